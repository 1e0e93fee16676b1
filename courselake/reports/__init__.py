"""The platform's eighteen standard reports. Each returns a DataFrame in its documented sort order.

Reports are evaluated lazily. The only eager work is hot key detection on the join key, which runs when a joined table
is too large to broadcast.

Unless a report says otherwise, counts include cancelled enrollments and revenue excludes them. Strings sort by code
point. Every sort ends with a unique tiebreaker column, which makes it deterministic and lets Spark split a long run of
equal values across partitions.
"""
