"""DataFrame transformations that compute business metrics from call detail records."""
