"""Reference implementations of the jobs that process rows sequentially in plain Python.

Each function takes the tables as lists of dicts and returns the expected rows for the job of the
same name. They share no code with the library.
"""

from tests.sequential import commands, index, messaging, replication, requests, source


def get_reference_model(job_name):
    """Return the reference implementation of a job, or None if it has none."""
    modules = commands, index, messaging, replication, requests, source
    return next(
        (getattr(module, job_name) for module in modules if hasattr(module, job_name)),
        None,
    )
