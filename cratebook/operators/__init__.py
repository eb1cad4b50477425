"""Business logic implemented as DataFrame transformations.

Parameters named `orders` or `invoices` expect the output of `cleaning.clean_orders` or
`cleaning.clean_invoices`, or a stored table with those columns. `raw_orders`, `raw_invoices` and
`updates` expect records as loaded. Monetary amounts are returned as exact decimals.
"""
