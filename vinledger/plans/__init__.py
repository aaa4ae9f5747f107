"""The reconciliation jobs and analyses, composed from the operators."""
