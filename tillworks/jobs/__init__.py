"""Jobs that publish the layers of an environment. Each job validates its input first and publishes atomically."""
