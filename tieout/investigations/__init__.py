"""Root cause analysis for failed checks, and audit evidence for repairs."""
