"""Reports and jobs composed from the operators.

``reports`` holds the five reports of the batch job as DataFrame functions.
The ``*_queries`` modules expose every report and building block as a function
of ``(spark, root)``, reading the stored tables below ``root`` with default
parameters; next to each sits, where one can be written, an independent SQL
statement of the same result for testing.
"""
