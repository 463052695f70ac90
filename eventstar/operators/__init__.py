"""DataFrame-to-DataFrame operators the models are composed from."""
