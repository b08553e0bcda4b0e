"""Reports implemented as DataFrame transformations.

``word_sets`` arguments hold English messages with a ``words`` column; ``matched`` arguments hold
the subset that was assigned a topic, stored in ``subreddit``. Records are not deduplicated
unless a function says otherwise. Ties are always broken by name or ID.
"""
