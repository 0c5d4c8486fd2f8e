"""Core transformations: order cleaning, line item joins, aggregation and reporting."""
