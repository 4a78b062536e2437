"""Per-creditor reconciliation rules, implemented as DataFrame transformations."""
