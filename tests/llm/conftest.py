from hypothesis import HealthCheck, settings

# Generate deterministic examples, and disable time limits because Spark runs on the same machine.
settings.register_profile(
    "corpus",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")
