"""Business rules that derive features from extracts, implemented as DataFrame transformations.

Reading extracts and writing stage outputs are handled by ``grantmill.plans``, not by this package.
"""
