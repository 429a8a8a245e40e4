"""Graph analysis jobs over the relationships between suppliers, projects and applicants."""
