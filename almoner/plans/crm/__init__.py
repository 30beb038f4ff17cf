"""The fundraising warehouse: staging views, donor and campaign marts, and key tests."""
