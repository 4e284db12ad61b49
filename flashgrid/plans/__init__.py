"""End-to-end plans: product pipelines and the jobs built on them."""
