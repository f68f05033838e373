"""DataFrame-to-DataFrame operators: generic relational building blocks and the
domain jobs built from them."""
