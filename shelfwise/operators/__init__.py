"""DataFrame -> DataFrame building blocks. Each is lazy: nothing here runs a
Spark action except model fitting, which is marked in its docstring."""
