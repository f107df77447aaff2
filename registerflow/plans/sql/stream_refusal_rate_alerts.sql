FROM ${refusal_rate_alerts}
