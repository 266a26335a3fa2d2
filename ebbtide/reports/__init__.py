"""Batch reports built on the operators: averages, feed health, capacity planning, run audits and alert backtests."""
