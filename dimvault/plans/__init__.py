"""Jobs: batch-by-batch loads with durable publishing, and the reports over them."""
