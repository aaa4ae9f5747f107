"""Models trained on the reconciled catalogue to fill the gaps left by reconciliation."""
