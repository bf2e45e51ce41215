"""Read-only analyses of stock, sales, the ledger and demand."""
