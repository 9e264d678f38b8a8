"""Marketing profiles: features, segments, audiences and income statistics."""
