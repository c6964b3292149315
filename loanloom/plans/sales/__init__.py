"""The monthly loan sales view and related reports."""
