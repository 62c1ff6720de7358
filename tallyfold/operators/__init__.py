"""DataFrame operators: hierarchy, rates, currency, CPI, changes, diary, streaks, quality."""
