"""DataFrame transformations that implement the business logic, shared by batch and streaming jobs."""
