"""Column expressions for weekly dates, arithmetic, backtest splits and regression terms."""
