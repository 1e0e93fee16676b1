"""Analytics jobs beyond the standard reports. Results are unordered unless a job documents otherwise."""
