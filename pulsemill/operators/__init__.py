"""DataFrame transformations that do not depend on storage paths or the current time.

Input logs must have the schema ``Warehouse`` returns: the declared columns plus ``event_date``.
"""
