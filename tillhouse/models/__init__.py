"""Statistical models of demand, stores and individual sales. Data stays on executors; only parameters are collected."""
