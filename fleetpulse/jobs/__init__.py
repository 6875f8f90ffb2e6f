"""Jobs that update a store or publish from it.

Each job stages its writes on the given `Store`. The caller commits, so writes from several jobs
can become visible atomically.
"""
