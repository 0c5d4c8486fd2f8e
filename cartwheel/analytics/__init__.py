"""Business analytics for orders, revenue, sellers, buyers, payments, deliveries and reviews."""
