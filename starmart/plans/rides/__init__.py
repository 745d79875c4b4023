"""The ride-booking star schema: schemas, models, pipelines and reports."""
