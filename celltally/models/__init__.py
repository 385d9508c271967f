"""Models trained on call detail records, using Spark for feature aggregation and MLlib or closed-form fits."""
