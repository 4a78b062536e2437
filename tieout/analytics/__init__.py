"""Reports, estimates, debtor graphs and machine learning models built on the reconciled ledgers."""
