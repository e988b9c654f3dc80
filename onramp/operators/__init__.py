"""DataFrame-to-DataFrame operators; none of them starts a Spark job."""
