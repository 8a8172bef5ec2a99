SELECT DISTINCT * FROM trades WHERE isfinite(price) AND isfinite(quantity)
