"""Machine learning models trained on reconciliation verdicts and account history."""
