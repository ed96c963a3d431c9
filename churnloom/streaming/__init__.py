"""Tables updated incrementally from streams of warehouse rows and scores.

Claims and enrolment can be corrected years later, so streams use no watermark and never drop late data.
"""
