"""DataFrame-to-DataFrame operators: normalize, tag, split, price, summarize, reconcile."""
