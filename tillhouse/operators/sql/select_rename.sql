SELECT reason, status AS return_status, refund_amount FROM kept_returns
