"""Statistical models of installs, orders, buyers and publisher sites."""
