"""Jobs that modify tables. They write to the warehouse at ``target``, never to their source, and are safe to rerun."""
