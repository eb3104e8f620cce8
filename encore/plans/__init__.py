"""Plans: staging, star-schema builds, pipelines, reports and models."""
