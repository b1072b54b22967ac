"""DataFrame transforms: feature frames, serving joins, evaluation, sampling."""
