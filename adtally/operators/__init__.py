"""DataFrame transforms shared across jobs. All of them stay parallel under heavy key skew."""
