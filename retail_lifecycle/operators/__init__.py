"""DataFrame-to-DataFrame operators of the analytics: cleaning, RFM, cohorts, CLV, reports."""
