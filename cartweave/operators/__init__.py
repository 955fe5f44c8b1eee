"""DataFrame transformations. Publishing their output is left to ``cartweave.plans``.

Some trigger Spark jobs eagerly, either to materialize a result that they reuse or to check for
hot keys before choosing a plan.
"""
