"""DataFrame transformations for the billing model: staging, repaired ledgers, reconciliation results and marts."""
