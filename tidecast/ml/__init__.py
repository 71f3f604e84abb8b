"""Chained multi-step regressors: a fixed linear chain and Spark ML chains."""
