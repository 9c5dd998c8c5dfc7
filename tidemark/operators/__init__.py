"""DataFrame-in, DataFrame-out building blocks shared by the jobs."""
