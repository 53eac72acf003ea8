"""The ad-click log: publishing typed clicks as text records and ingesting them back."""
