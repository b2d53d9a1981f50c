"""The site's business rules and reports, implemented as DataFrame transformations."""
