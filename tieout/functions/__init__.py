"""Column expressions for ledger text, dates, amounts and keys. All of them run in the JVM."""
