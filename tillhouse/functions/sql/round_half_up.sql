SELECT return_id, refund_amount, round(refund, 2)::DOUBLE AS rounded FROM kept_returns
