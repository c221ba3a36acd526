SELECT unnest([
    'accounts', 'payments', 'remits', 'utility_charges', 'cust_charges', 'adjustment_amts', 'adjustments', 'export_rc'
]) AS feed
