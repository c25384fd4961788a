SELECT return_id, refund_amount, round_even(refund_amount * 100, 0) / 100 AS rounded FROM kept_returns
