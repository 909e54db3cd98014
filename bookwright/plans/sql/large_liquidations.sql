SELECT l.* FROM liquidations l JOIN thresholds USING (ticker) WHERE px_00::DECIMAL(19,8) * filled_qty > threshold_usd
