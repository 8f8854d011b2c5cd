"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, `movements`, `notifications`, `headers` and `layers` are the outputs of
`matflow.operators.cleaning`, and quantities and amounts remain exact decimals.

Most functions are lazy and only build a query plan. Those that iterate or reuse an intermediate result
evaluate it eagerly with `matflow.session.materialize`.
"""
