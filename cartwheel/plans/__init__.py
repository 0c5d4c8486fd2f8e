"""Batch jobs that refresh the warehouse layers and publish the results downstream."""
