"""Chain and token constants.

Every name the jobs match on lives here, in one frozen specification, so a
chain with other module names or token ids is a new ``ChainSpec`` and not new
code.  The defaults describe the home chain ``hub``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ChainSpec:
    # Denominations of the two stablecoins, and the home chain's address prefix.
    usdc_denom: str = "uusdc"
    usdn_denom: str = "uusdn"
    home_prefix: str = "hub"
    # CCTP: home domain id (text) and the token id of outbound USDC.
    home_domain: str = "4"
    cctp_out_denom: str = "5c3f0e9a7b21d4c86e0f93a1b7d25c48e6a90f13b2c7d58e41a6f09b3c2d7e15"
    # USDC mint and burn events: the chain's own names, then the newer circle names.
    mint_event_old: str = "hub.fiattokenfactory.MsgMint"
    mint_event_new: str = "circle.fiattokenfactory.v1.MsgMint"
    burn_event_old: str = "hub.fiattokenfactory.MsgBurn"
    burn_event_new: str = "circle.fiattokenfactory.v1.MsgBurn"
    cctp_mint_event: str = "circle.cctp.v1.MintAndWithdraw"
    cctp_received_event: str = "circle.cctp.v1.MessageReceived"
    # USDN events: portal receipt (block event), portal send (message event), index update (block event).
    portal_in_event: str = "hub.dollar.portal.v1.MTokenReceived"
    portal_out_event: str = "hub.dollar.portal.v1.USDNTokenSent"
    index_event: str = "hub.dollar.v1.IndexUpdated"
    yield_claimed_event: str = "hub.dollar.v1.YieldClaimed"
    # Message type URLs.
    send_msg: str = "/cosmos.bank.v1beta1.MsgSend"
    lock_msg: str = "/hub.dollar.vaults.v1.MsgLock"
    unlock_msg: str = "/hub.dollar.vaults.v1.MsgUnlock"
    transfer_msg: str = "/hub.dollar.portal.v1.MsgTransfer"
    claim_msg: str = "/hub.dollar.v1.MsgClaimYield"
    # Start dates: USDC volume and users; CCTP era cut-over (belongs to the new
    # era); USDN supply and users; USDN volume.
    usdc_start: dt.date = dt.date(2023, 11, 17)
    cctp_cutover: dt.date = dt.date(2024, 11, 1)
    usdn_start: dt.date = dt.date(2025, 3, 1)
    usdn_vol_start: dt.date = dt.date(2025, 3, 5)

    @property
    def mint_msg_old(self) -> str:
        """Message type of the chain's own mint message (event name with a leading slash)."""
        return "/" + self.mint_event_old

    @property
    def burn_msg_old(self) -> str:
        return "/" + self.burn_event_old


HUB = ChainSpec()
