"""Row-level rules of the invoice data: products, cancellations, purchases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight columns an invoice line carries from the shop's export, in order.
SOURCE_COLUMNS = (
    "invoice", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
)

# Prefix of a credit note (cancellation) invoice; case matters.
CANCEL_PREFIX = "C"


def is_product_code(stock_code: Column) -> Column:
    """True when the stock code begins with an ASCII digit; NULL code gives NULL.

    Postage, fees and other non-product codes (POST, DOT, M, BANK CHARGES, C2,
    voucher codes) start with a letter. A first-character range test stays a
    plain comparison in generated code, unlike a regular expression.
    """
    return F.substring(stock_code, 1, 1).between("0", "9")


def is_cancellation(invoice: Column) -> Column:
    """True when the invoice starts with capital C; NULL for a NULL invoice."""
    return invoice.startswith(CANCEL_PREFIX)


def is_purchase(is_cancel: Column) -> Column:
    """A purchase line is a clean line that is definitely not a cancellation.

    A NULL flag (NULL invoice) is not a purchase.
    """
    return F.coalesce(~is_cancel, F.lit(False))


def line_revenue(quantity: Column, price: Column) -> Column:
    """Quantity times unit price, exact, as money; NULL when either is NULL."""
    return (quantity * price).cast("decimal(20,2)")
