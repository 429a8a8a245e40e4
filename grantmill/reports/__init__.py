"""Reporting jobs that summarise suppliers, consultants, projects and outcomes to help prioritise inspections."""
