"""Models that predict sectors, beneficiary counts, review priorities and future demand."""
