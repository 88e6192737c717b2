"""Load and report plans: finance ledger, shop sales and the finance report."""
