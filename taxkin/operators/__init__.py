"""DataFrame -> DataFrame operators of the tax-unit and poverty jobs."""
