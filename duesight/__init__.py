"""duesight: customer-engagement features and contact-outcome scoring on Spark.

Contact logs (WhatsApp, SMS, placed calls, voice-bot callbacks, field visits)
are rolled up into one profile per borrower, joined to account data, and fed
to gradient-boosted classifiers that estimate how likely each collection
action is to end in payment.  Every step is a Spark DataFrame job.
"""

__version__ = "0.1.0"
