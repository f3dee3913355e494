"""Model configs and linear algebra routines for fitting a single series inside a Spark task."""
